"""Transit wait-time analytics on Spark.

Loads daily feeds of observed train arrivals and a static schedule, merges the
feeds into keyed histories, and measures how long riders really wait: hourly
average waits, exact wait-time distributions and quantiles for every route and
platform at once.
"""
