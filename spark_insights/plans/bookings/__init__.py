"""Fitness-class bookings: cleaning, profiling, encoding, resampling, binning and models."""
