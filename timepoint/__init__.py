"""Bus punctuality analytics on Spark: from timetable feeds to arrivals, rollups and reports."""
