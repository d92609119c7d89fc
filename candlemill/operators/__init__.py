"""DataFrame operators for frames, ticks, bars and indicators. They perform no I/O."""
