SELECT * EXCLUDE (feed) FROM {{feed_events}} WHERE feed = 'csv'
