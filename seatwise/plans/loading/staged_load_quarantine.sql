FROM staged_outcomes
