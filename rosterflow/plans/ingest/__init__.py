"""Jobs that publish profiles to the topic and load them into flat tables."""
