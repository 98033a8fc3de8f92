"""Streaming warehouse loads that handle out-of-order, late-arriving and duplicate records."""
