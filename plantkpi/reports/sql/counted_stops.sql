SELECT * FROM counted_states WHERE us > 0 AND condition_type <> 'Running'
