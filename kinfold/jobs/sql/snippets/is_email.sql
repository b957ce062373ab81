-- Whether the whole text is an email address.
coalesce(regexp_full_match({0}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}'), false)
