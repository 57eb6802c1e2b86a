"""Named jobs and reports over a folder of lead tables, and the promotion run."""
