"""Bed utilization expressions shared by the capacity reports and the warehouse."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from carelake.functions.numeric import percent_of_rows
from carelake.functions.temporal import hours_between, whole_minutes_between

# Maps each output column to the occupancy status it counts.
STATUS_COLUMNS = {
    "occupied_beds": "Occupied",
    "available_beds": "Available",
    "in_housekeeping": "Housekeeping",
    "in_maintenance": "Maintenance",
    "blocked_beds": "Blocked",
}


def beds_in_status(name: str) -> Column:
    """Return an aggregate counting bed records with status ``STATUS_COLUMNS[name]``, aliased as ``name``."""
    return count_if(col("occupancy_status") == STATUS_COLUMNS[name]).alias(name)


def occupancy_pct() -> Column:
    """Return an aggregate computing the percentage of bed records that are occupied."""
    return percent_of_rows(col("occupancy_status") == STATUS_COLUMNS["occupied_beds"])


def cleaning_minutes() -> Column:
    return whole_minutes_between("cleaning_start", "cleaning_end")


def hours_occupied() -> Column:
    return hours_between("occupancy_start", "occupancy_end")
