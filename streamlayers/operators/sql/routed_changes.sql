-- The changes that the loaded rules route.
SELECT * FROM rule_outcomes WHERE in_force AND outcome = 'routed'
