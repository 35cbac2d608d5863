"""Point-in-time transfer features and behavioural account profiles."""
