"""End-to-end plans: the incentive base and the ageing report in both forms."""
