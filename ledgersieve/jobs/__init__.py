"""Jobs that write their results: batch validation, publishing and table maintenance."""
