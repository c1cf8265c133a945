"""farebox.streaming."""

#: Age limit of the file sources.  By default files a week older than the newest
#: are skipped, and names are forgotten after a week, so that a file landing
#: again would be read twice.  Neither may happen here.
NEVER_TOO_OLD = "36500d"
