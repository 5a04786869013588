"""DataFrame operators: detector, health, rollups, features, conditioning, gate rules, models and ingest."""
