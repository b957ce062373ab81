-- The length of the common prefix in upper case, at most 20.
len([
    n FOR n IN range(1, 21)
    IF n <= least(length({0}), length({1})) AND left(upper({0}), n) = left(upper({1}), n)
])
