SELECT * EXCLUDE (feed) FROM {{feed_events}}
