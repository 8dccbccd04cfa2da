{{feed_marts}} SELECT * FROM status_results
