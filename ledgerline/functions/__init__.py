"""Column expressions shared by the jobs: cleaning rules, cash-flow splits and the risk score."""
