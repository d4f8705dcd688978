"""Default parameters of the named queries: place, keywords, tags and range."""

# The place whose trends the producer follows.
PLACE = 870018

# Keywords of the keyword-matching reports, in rank order.
KEYWORDS = ["#RinkRivals", "Group F", "U.S. Tour", "$NRTH", "C++ Night"]

# Tags of the trend panel.
PANEL_TAGS = ["#RinkRivals", "Group F", "#MapleMarathon", "#LakeshoreLive", "#PuckDrop"]

# Tags of the two histogram panels.
HISTOGRAM_TAGS = ["#RinkRivals", "Group F"]

# The dashboard range: start inclusive, stop exclusive (UTC).
START = "2026-03-02 00:00:00"
STOP = "2026-03-30 00:00:00"

# The week that read_points_range reads.
WEEK_START = "2026-03-09 00:00:00"
WEEK_STOP = "2026-03-16 00:00:00"

# Posts per producer run.
FIRST_POSTS = 20

# Authors per tag in the top-users report.
TOP_USERS = 10
