"""DataFrame -> DataFrame operators: roll-ups, dimensions, history, incremental loads, quality and forecasts."""
