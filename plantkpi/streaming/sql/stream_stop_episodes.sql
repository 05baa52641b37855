SELECT * FROM stop_episodes
