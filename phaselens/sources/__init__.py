"""Table readers, the raw phase-log parser, report and export sinks, and the shared work folder."""
