FROM {alert_events}
