"""Where data is read from and written to: the API, topics, lakes and the warehouse."""
