"""A four-message mailbox whose results were worked out by hand.

The people, addresses and texts are made up for the tests.
"""

GOLDEN = {
    "ann/inbox/1.": (
        "Message-ID: <1.100.Mail.t@h>\n"
        "Date: Mon, 14 May 2001 16:39:00 -0700 (PDT)\n"
        "From: ann@corp.example\n"
        "To: bob@corp.example,\n"
        "\tcy@example.org\n"
        "Subject: Plan\n"
        "X-From: Ann Lee\n"
        "X-To: Bob Ray <b>, Cy Fox <c>\n"
        "\n"
        'Hello, "Bob"\n'
    ),
    "ann/_sent/2.": (
        "Message-ID: <2.100.Mail.t@h>\n"
        "Date: Sun, 28 Oct 2001 07:30:00 +0000\n"
        "From: ann@corp.example\n"
        "To: dee@corp.example, eve@corp.example\n"
        "Subject: FW: Plan\n"
        "X-From: Ann Lee <a>\n"
        "X-To:\n"
        "\n"
        "-----Original Message-----\n"
        "x\n"
        "-----Original Message-----\n"
    ),
    "ann/inbox/3.": (
        "Message-ID: <3.100.Mail.t@h>\n"
        "Date: Mon, 31 Dec 2001 20:00:00 -0800 (PST)\n"
        "From: a.lee@corp.example\n"
        "Subject:\n"
        "X-From: Ann Lee <a>\n"
        "\n"
        "see fwd: x\n"
    ),
    "cy/inbox/4.": (
        "Message-ID: <4.100.Mail.t@h>\n"
        "Date: Tue, 1 Jan 2002 03:00:00 +0530\n"
        "From: cy@example.org\n"
        "Cc: bob@corp.example, cy@example.org\n"
        "Subject: Re: Plan\n"
        "X-From: Cy Fox <c>\n"
        "X-cc: Ray, Bob <b>, C Fox <c>\n"
        "\n"
        "-----Original Message-----\n"
    ),
}
