-- What the rule in force at its arrival did with each clean change that had one.
SELECT *
FROM rule_outcomes
WHERE in_force OR edited_at <= arrived_at
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY edited_at DESC NULLS LAST, edit_no DESC) = 1
