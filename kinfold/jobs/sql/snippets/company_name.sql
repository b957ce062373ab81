-- In upper case, without punctuation and without one trailing legal suffix.
[
    nullif(regexp_replace(
        @tidy(bare),
        '(^| )(INC|CORP|CORPORATION|LTD|LIMITED|LLC|LP|LLP|PLC|PTY|SA|AG|GMBH|BV|NV|CO|COMPANY)$',
        ''
    ), '')
    FOR bare IN [regexp_replace(upper({0}), '[.,;:]', '', 'g')]
][1]
