FROM {evaluate_alert_rules}
