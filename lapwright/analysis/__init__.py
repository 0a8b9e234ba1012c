"""Descriptive analyses of results, pace, pit stops, tyres and weather."""
