SELECT station_id, obs_date, element, value, mflag, qflag, sflag, passed_qa FROM window_observations
