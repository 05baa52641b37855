SELECT * FROM load_state_intervals
