-- The clients with several values of a label.
SELECT client_id, attribute, count(DISTINCT label) AS distinct_values,
       min(label) AS lowest_value, max(label) AS highest_value
FROM (UNPIVOT raw_messages ON email_provider, stream, platform INTO NAME attribute VALUE label)
GROUP BY client_id, attribute
HAVING distinct_values > 1
