"""Ready-made jobs and reports. Each is a function of a session and an input location that returns a DataFrame.

Live jobs also take a ``Run``; without one they process their whole input once, in scratch space. Batch jobs that
write take an ``output`` folder, which likewise defaults to scratch space.
"""
