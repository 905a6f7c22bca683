"""Golden test data: two hand-written synthetic archives and the expected daily table."""

from datetime import date

from tests.build import EARLIER, LATER

FIRST, SECOND = "USC00000001", "USW00000002"

LINES_2010 = [
    "USC00000001,20100124,TMAX,50,,,7,0700",
    "USC00000001,20100124,TMAX,61,,,7,0700",
    "USC00000001,20100124,TMIN,-72,,I,7,0700",
    "USC00000001,20100124,PRCP,0,T,,7,2400",
    "USC00000001,20100124,SNWD,25,,,7,0700",
    "USW00000002,20100124,TMAX,100,,,A,",
    "USW00000002, 20100124 ,TMIN,-5,,,a,",
    "USW00000002,20100125,PRCP,13,,,A,,extra",
    "USX00000009,20100124,TMAX,oops,,,7,0700",
]

LINES_2011 = [
    "USW00000002,20100124,TMAX,111,,,Z,",
    "USW00000002,20100124,SNOW,20,,,A,",
    "USC00000001,20100124,PRCP,3,,,7,0000",
    "USC00000001,20110124,TMAX,0,,,7,0700",
    "USC00000001,20110124,TMIN,-400,,,7,0700",
]

# A valid line, then one with an invalid date that fails the whole file.
LINES_WITH_BAD_DATE = [
    "USC00000001,20100124,TMIN,-1,,,7,0700",
    "USC00000001,20100230,TMAX,5,,,7,0700\r",
]

# Expected rows after loading 2010 at EARLIER and 2011 at LATER.
EXPECTED_DAILY_ROWS = [
    (FIRST, date(2010, 1, 24), 0, None, None, 3, None, LATER, LATER),
    (FIRST, date(2010, 1, 24), 420, 61, -72, None, None, EARLIER, EARLIER),
    (FIRST, date(2010, 1, 24), 1440, None, None, 0, None, EARLIER, EARLIER),
    (FIRST, date(2011, 1, 24), 420, 0, -400, None, None, LATER, LATER),
    (SECOND, date(2010, 1, 24), None, 111, -5, None, 20, EARLIER, LATER),
    (SECOND, date(2010, 1, 25), None, None, None, 13, None, EARLIER, EARLIER),
]

EXPECTED_ROWS_WITHOUT_TIMESTAMPS = [row[:-2] for row in EXPECTED_DAILY_ROWS]
