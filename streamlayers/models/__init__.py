"""Jobs that train models on the app log, save them, and report evaluation metrics."""
