"""Mailbox folders written as mbox files. All mail is made up for the tests."""

import hashlib
import mailbox
from pathlib import Path

from conftest import mail_rows
from mailyard.sources.mbox import export_mbox

HEAD = "Message-ID: <{}@y>\nDate: {}\n\n"
FILES = {
    "ann/inbox/1.": HEAD.format(1, "Sat, 3 Mar 2001 08:05:09 +0000") + "From here\n>From there\n>> From\nxFrom x\n",
    "ann/inbox/2.": HEAD.format(2, "Fri, 2 Mar 2001 23:05:09 -0100").replace("\n", "\r\n") + "a\rFrom b\r\nFrom c",
    "ann/inbox/3.": "",
    "ann/inbox/old/1.": HEAD.format(3, "no date") + "\n\n",
    "bob/sent/9.": HEAD.format(4, "Sat, 13 Oct 2001 00:00:00 +0000") + "caf\xe9\n",
}
INBOX = (
    b"From - Thu Jan  1 00:00:00 1970\n\n\n"
    b"From - Sat Mar  3 00:05:09 2001\nMessage-ID: <2@y>\nDate: Fri, 2 Mar 2001 23:05:09 -0100\n\na\rFrom b\n>From c\n\n"
    b"From - Sat Mar  3 08:05:09 2001\nMessage-ID: <1@y>\nDate: Sat, 3 Mar 2001 08:05:09 +0000\n\n>From here\n>>From there\n>> From\nxFrom x\n\n"
)


def test_every_folder_becomes_one_file(spark, scratch):
    found = export_mbox(mail_rows(spark, FILES).select("path", "content"), f"{scratch}/mail").collect()
    assert sorted((r.folder, r.messages) for r in found) == [("ann/inbox", 3), ("ann/inbox/old", 1), ("bob/sent", 1)]
    written = {str(p.relative_to(f"{scratch}/mail")) for p in Path(f"{scratch}/mail").rglob("*") if p.is_file()}
    assert written == {f"{r.folder}.mbox" for r in found}
    for row in found:
        data = Path(f"{scratch}/mail/{row.folder}.mbox").read_bytes()
        assert (row.bytes, row.md5) == (len(data), hashlib.md5(data).hexdigest())
        assert len(mailbox.mbox(f"{scratch}/mail/{row.folder}.mbox")) == row.messages
    assert Path(f"{scratch}/mail/ann/inbox.mbox").read_bytes() == INBOX


def test_no_messages_give_no_files(spark, scratch):
    assert export_mbox(mail_rows(spark, FILES).select("path", "content").where("path = ''"), f"{scratch}/mail").collect() == []
