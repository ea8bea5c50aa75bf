WITH rules AS (FROM alert_rules)
SELECT rule_uid, deployment_id, labels, tick, value, state FROM {states_under_rules}
