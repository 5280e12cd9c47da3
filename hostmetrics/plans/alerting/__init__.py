"""Jobs that turn readings classified by severity into actionable alerts."""
