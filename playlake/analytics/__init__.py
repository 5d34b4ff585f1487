"""Title, audience and service load reports, implemented as transformations of silver DataFrames."""
