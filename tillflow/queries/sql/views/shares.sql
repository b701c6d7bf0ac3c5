SELECT * FROM allocations WHERE pairing = 'history'
