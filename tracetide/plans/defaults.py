"""Default values for job parameters."""

JOB_ID = 6_000_000_007
INSTANT_S = 660_000

STEP_S = 600
MEASUREMENT_STEP_S = 300
FINE_STEP_S = 60
OVERVIEW_STEP_S = 36_000
ALL_STEPS_S = (FINE_STEP_S, MEASUREMENT_STEP_S, STEP_S, OVERVIEW_STEP_S)
