"""Concrete jobs over the warehouse's raw tables.

``players``   the cumulative players dimension and its type 2 history
``boxscores`` the deduplicated box-score fact and its reports
``graph``     the player, team and game property graph
``weblog``    web-request ingest, user activity and monthly metric arrays

Each job is a function of ``(spark, data_dir)`` with keyword parameters, and
returns a DataFrame.
"""
