-- uses: rule_outcomes
SELECT rule, violations, rule = 'unknown_charge' OR violations = 0 AS passed
FROM (SELECT count(nullif(COLUMNS(*), false)) FROM (SELECT breaks.* FROM rule_outcomes))
UNPIVOT (violations FOR rule IN (COLUMNS(*)))
