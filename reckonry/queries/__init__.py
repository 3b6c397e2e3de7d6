"""Named queries. Each takes a session and the folder of a ``Dataset`` and returns a DataFrame.

A query never changes the dataset. Those that run a job give it a new store in scratch space and return what it
published there, which makes them rehearsals of the job on real data.
"""
