"""Read-only reports: KPIs, ward and bed utilization, feed quality and audits."""
