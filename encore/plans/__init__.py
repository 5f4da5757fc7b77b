"""Jobs over the event log and catalog: the star schema, its questions and listening reports."""
