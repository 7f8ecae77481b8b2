"""DataFrame -> DataFrame operators of the balance report and the feed around it."""
