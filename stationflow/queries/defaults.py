"""Default query arguments."""

from datetime import datetime

# A fixed timestamp keeps query results deterministic across runs.
RUN_TIME = datetime(2012, 1, 24, 12)
RUN_DATE = RUN_TIME.date()

YEAR_PREFIXES = ("190", "20")
COLLECT_LIST = "collect"

STATE = "CO"
ANCHOR_STATION = "USC90000001"
EXCLUDED_STATIONS = ("USW90000003",)

# The states in which stations are expected.
HOME_STATES = tuple(
    "ME NH VT NY MA CT RI PA NJ MD DE VA WV NC SC GA FL AL TN KY OH OK IL CO".split()
)
