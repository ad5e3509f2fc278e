SELECT DISTINCT strftime(moment, '%H%M%S')::INTEGER AS time_key, hour(moment)::INTEGER AS hour,
       minute(moment)::INTEGER AS minute, second(moment)::INTEGER AS second,
       strftime(moment, '%p') AS am_pm
FROM landed_moments
