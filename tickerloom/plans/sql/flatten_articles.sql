SELECT * EXCLUDE (reason) FROM $judged_articles WHERE reason IS NULL
