"""Default run months for jobs."""

# The latest month with stored rankings, and therefore the month whose catalogue is due.
RUN_MONTH = "202606"

# The first month available only as fetched pages, and its offset in months from the last labelled catalogue.
NEXT_RUN_MONTH = "202607"
NEXT_RUN_INTERVAL = 2
