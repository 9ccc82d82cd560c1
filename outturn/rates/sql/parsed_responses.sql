WITH checked AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS valid FROM rate_responses
)
SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS answer FROM checked
