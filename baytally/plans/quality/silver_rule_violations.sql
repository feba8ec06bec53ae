-- uses: rule_outcomes
SELECT outcome.key AS rule, * EXCLUDE (outcome, breaks)
FROM (SELECT *, unnest(map_entries(breaks::MAP(VARCHAR, BOOLEAN))) AS outcome FROM rule_outcomes)
WHERE outcome.value
