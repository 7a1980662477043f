SELECT lower(lab_test.status) AS status, count(*) AS tests_count,
       min(test_date) AS earliest_test, max(test_date) AS latest_test
FROM lab_test
GROUP BY ALL
