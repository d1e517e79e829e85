"""Sources and sinks: landing files, the bronze history and published catalog tables."""
