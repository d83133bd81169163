"""Random walks and PageRank, for any number of users at once."""
