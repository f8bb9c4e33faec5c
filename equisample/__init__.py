"""Breakpoint series to equally sampled series, in batch and in Structured Streaming.

A breakpoint series has a row only when a value changes. Resampling turns it
into one value per fixed window: the unweighted mean of the window's readings
plus the carry, the latest reading before the window.
"""

__version__ = "0.1.0"
