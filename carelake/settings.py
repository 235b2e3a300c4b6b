"""Defaults shared by all jobs. Each job takes them as arguments, and no result depends on the wall clock."""

from datetime import date

# The reporting date, used as "today" and as the reference date for ages and look-back periods.
AS_OF = date(2024, 12, 31)

# Random seed for every split, sample and model, so that runs are reproducible.
SEED = 42
