"""Models trained on the lakes: sentiment, forecasts, segments, recommendations and topics."""
