SELECT lifter_name, year, churns FROM churn_labels
