"""Preprocessing that turns raw tables into training data.

Prepared rows keep all their original columns and gain the working columns defined here, so predictions never have
to be joined back to their input.
"""

ROW_ID = "_row_id"
FEATURES = "_features"
LABEL = "_label"
SPLIT = "_split"
TIME = "_time"
SERIES = "_series"

WORKING_COLUMNS = (ROW_ID, FEATURES, LABEL, SPLIT, TIME, SERIES)
