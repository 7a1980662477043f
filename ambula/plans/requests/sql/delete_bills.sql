FROM billing ANTI JOIN (FROM inbox WHERE action = 'delete_bill') USING (bill_id)
