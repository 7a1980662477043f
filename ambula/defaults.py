"""Default values for job parameters.

Jobs never read the system clock, so retries and reruns are deterministic. The CLI passes the current time when
``--as-of`` is omitted.
"""

from datetime import datetime

AS_OF = datetime(2025, 6, 16, 12, 0)
REPORT_YEAR = AS_OF.year - 1
TRAINING_CUTOFF = datetime(AS_OF.year, 1, 1)

# Sample search terms covering surrounding whitespace with an accent, both wildcards, an apostrophe and a blank term.
PATIENT_SEARCH_TERMS = (" RÉN ", "m_l%th", "o'b", " ")
DOCTOR_SEARCH_TERM = " VÉ "
