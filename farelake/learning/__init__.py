"""Models trained on ride data: fares, durations, demand, waiting points and anomalies. All are deterministic."""
