"""Jobs that train models on profiles and message traffic."""
