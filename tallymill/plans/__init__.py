"""Models, audits and reports for each feed, implemented as DataFrame transformations."""
