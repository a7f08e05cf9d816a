"""Collect, store and analyse the channels, videos and comments of a video platform on Spark."""
